"""Query plans over the warehouse and the ETL sources, written with the DataFrame API."""
