"""Writers for report text and tables."""
