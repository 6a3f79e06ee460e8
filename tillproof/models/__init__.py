"""Models trained on the feed and the item master."""
