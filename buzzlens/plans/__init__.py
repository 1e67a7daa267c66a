"""Jobs: compositions of operators over the tables of a folder, one function per job."""
