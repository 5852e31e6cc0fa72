"""Reading tables with their declared schemas, and the shared work folder."""
