"""Serving layer: keyed updates, serving tables and the dashboard panels that query them."""
