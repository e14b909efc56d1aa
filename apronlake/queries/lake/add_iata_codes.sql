SELECT snapshots.*, airports.iata AS origin_iata, airlines.iata AS airline_iata
FROM ${raw_snapshots} AS snapshots
LEFT JOIN airports ON airports.icao = origin_icao
LEFT JOIN airlines ON airlines.icao = airline_icao
