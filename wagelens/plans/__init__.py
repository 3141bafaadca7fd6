"""Jobs that write: loading offers and official wages, publishing, the full refresh."""
