"""Text corpus preprocessing for language model training. See README.md in this directory."""
