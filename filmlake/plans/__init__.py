"""The data model: schema, keys and lazy DataFrame plan of every modeled table."""
