"""Jobs: multi-step plans that read the stored tables and write the monitoring tables."""
