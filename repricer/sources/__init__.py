"""Reading the input tables and writing run folders, stored copies and checkpoints."""
