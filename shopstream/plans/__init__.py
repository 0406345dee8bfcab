"""Reports and jobs over a folder of shop tables, and the jobs that write tables and logs."""
