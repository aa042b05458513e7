"""Graph analytics on the network of people connected by shared titles."""
