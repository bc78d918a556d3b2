"""Text corpus preprocessing for LLM training. The rest of strandgate does not depend on it."""
