"""Where data comes from and goes to: staging schemas, extract readers, CSV/JDBC, versioned tables."""
