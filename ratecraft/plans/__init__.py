"""Jobs composed from the operators: preparation, exploration, modelling, clustering."""
