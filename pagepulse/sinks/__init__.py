"""Writers: CSV count files, formatted text lines and search-index bulk files."""
