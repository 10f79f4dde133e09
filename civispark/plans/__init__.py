"""Jobs over a folder of stored tables, and the end-to-end release run."""
