"""The mart's jobs: dimensions, facts, warehouse loads and the analytics built on them."""
