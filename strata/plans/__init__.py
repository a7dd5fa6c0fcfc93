"""Jobs and reports over the stored tables, one function per job."""
