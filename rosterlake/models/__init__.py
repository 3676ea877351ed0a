"""Models trained on the current extract. Every pass over employee data runs in Spark."""
