"""Reading, landing and writing tables: raw zone, sinks, inventories and JDBC."""
