"""DataFrame transforms over message envelopes. Each works on batch and streaming input."""
