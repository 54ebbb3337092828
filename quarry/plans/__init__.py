"""Jobs composed from the operators: trips, listings and the body-mass regression."""
