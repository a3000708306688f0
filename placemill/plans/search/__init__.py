"""Jobs that turn search queries into places, listings and the work list."""
