"""Transform collected brands, images, opening hours and questions into the site's schema."""
