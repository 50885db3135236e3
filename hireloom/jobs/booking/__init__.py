"""Jobs for room slots and for accepting or rejecting bookings and vendor submissions."""
