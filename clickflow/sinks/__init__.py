"""Writers: day-partitioned text files, the warehouse table and the monitors' tables."""

__all__ = [
    
    
]
