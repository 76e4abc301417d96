"""Sync files pushed by editors to each site's keyed collections."""
