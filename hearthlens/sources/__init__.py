"""Readers and decoders for the landed provider feeds.

Each decoder turns one landed table (payload text kept as delivered, or the
provider's file lines) into long observation rows with an explicit landing
order, so that "the last landing wins" is well defined.
"""
