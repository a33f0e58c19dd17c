"""Complete jobs and reports.  Each takes a Spark session and the folder of
landed sources (plus optional parameters) and returns a lazy DataFrame."""
