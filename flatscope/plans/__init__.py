"""Jobs and analyses, implemented as DataFrame transformations or warehouse operations."""
