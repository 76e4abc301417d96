"""The lineup feed: each site's on-air and coming-soon titles, and their change history."""
