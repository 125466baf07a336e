"""Jobs over a folder of landed tables, their reference SQL and the job catalog."""
