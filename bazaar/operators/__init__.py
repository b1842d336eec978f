"""Row operators: cleaning, the star schema, marts, reports, checks and analytics."""
