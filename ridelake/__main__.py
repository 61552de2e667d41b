from ridelake.cli import main

main()
