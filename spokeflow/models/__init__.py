"""DataFrame transformations that define the staging views, marts and star schema."""
