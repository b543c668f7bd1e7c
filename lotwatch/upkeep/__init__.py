"""Table maintenance jobs. Each is safe to rerun or restart."""
