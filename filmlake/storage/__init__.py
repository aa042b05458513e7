"""Storage for catalog tables and views, and for intermediate data in the shared folder."""
