"""Email addresses, phone numbers and social profiles from the places' websites."""
