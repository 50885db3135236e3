"""Table schemas and constraints for the applicant-tracking database."""
