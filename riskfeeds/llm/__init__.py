"""Preparation of training text: filtering, de-duplication, decontamination, packing and
storage of tokens. The rest of the library does not depend on it."""
