"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers."""
