"""Jobs for onboarding milestones, from candidate selection to start date."""
