"""Re-export the intermediate table helpers that the corpus operators share with the billing jobs."""

from tallywatt.scratch import Scratch, releasing_shuffles, stored

__all__ = ["Scratch", "releasing_shuffles", "stored"]
