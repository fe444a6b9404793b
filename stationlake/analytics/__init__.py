"""Analytics on stored observations and topic messages, written as DataFrame transformations."""
