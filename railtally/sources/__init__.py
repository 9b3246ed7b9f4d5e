"""Input tables: readers with fixed schemas, the station directory and source months."""
