"""Raw zone maintenance: inventory, validation and compaction."""
