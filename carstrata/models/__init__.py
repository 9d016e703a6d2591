"""Models trained on the feed and the catalogue to validate reported values and impute missing ones."""
