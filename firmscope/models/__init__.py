"""MLlib models that estimate attributes missing from the public registers."""
