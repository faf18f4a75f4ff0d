"""Models trained on archived data. Training and scoring both run on Spark and are deterministic."""
