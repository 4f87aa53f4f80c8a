"""A music catalogue lakehouse and recommender, built from Spark DataFrame jobs."""
