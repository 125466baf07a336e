"""Column expressions: JSON codecs, epoch-aligned time windows and the cent-rounded running average."""
