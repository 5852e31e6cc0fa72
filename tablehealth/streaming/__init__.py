"""Health checks over tables read as Structured Streaming sources."""
