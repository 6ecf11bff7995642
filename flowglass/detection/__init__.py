"""Models trained on the 78 flow measures with Spark MLlib."""
