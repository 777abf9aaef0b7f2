"""SCD Type 2 history of station names and capacities."""
