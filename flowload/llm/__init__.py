"""Operators that prepare training text: de-duplicate, filter, label, tokenise, pack and shard."""
