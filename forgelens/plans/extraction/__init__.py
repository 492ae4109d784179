"""Jobs that select the data for an extraction run and land it in the raw zone."""
