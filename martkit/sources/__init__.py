"""Reading raw sources and writing table versions."""
