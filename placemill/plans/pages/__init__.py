"""Jobs that parse each brand's captured pages into tables."""
