"""Reports on commit volume and timing, and how they relate to repository popularity."""
