SELECT msg_partition, msg_offset, rowkey, courtid, carnum, energy AS car_energy, drive AS car_sub_energy,
    length_band AS stoptimelevel, hour_band AS intimelevel, written_day AS out_day
FROM stay_messages WHERE accepted
