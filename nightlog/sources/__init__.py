"""Reading the log and observation tables, and the persistent stores built from them."""
