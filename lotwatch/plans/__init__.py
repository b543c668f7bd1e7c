"""The two main jobs, load and audit, and the cycle that orchestrates them."""
