"""Low-cost approximations with known error: sketches, samples and balanced key ranges."""
