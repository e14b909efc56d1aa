WITH decoded AS ${topic_to_lake}
SELECT * FROM ${typed_fields}
