"""Message sources: a live broker, a recorded topic, or an incremental replay of a recording."""
