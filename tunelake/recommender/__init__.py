"""Track features, similarity search, latent factor models and hybrid recommendations."""
