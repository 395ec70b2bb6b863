"""DataFrame operators: staging, star schema, marts, checks and analytics."""
