"""Data sources and sinks: landed inputs, versioned tables and the storage bucket."""
